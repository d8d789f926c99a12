-- uses: _records
SELECT * FROM efforts
