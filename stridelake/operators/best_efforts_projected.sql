-- uses: _records
SELECT * FROM projected
