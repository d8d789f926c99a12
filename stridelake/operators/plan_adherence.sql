-- uses: _adherence
SELECT * FROM adherence
