-- uses: _weekly
SELECT * FROM pattern_final
