-- uses: _records
SELECT * FROM band
