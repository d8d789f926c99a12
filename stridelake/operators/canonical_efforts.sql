-- uses: _records
SELECT * FROM canonical
