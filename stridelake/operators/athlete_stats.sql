-- uses: _stats
SELECT * FROM stats
