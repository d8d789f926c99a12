-- uses: _progression
SELECT * FROM progression
