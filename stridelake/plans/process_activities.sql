-- uses: _processed
SELECT * FROM processed
