-- uses: _records
SELECT * FROM board
