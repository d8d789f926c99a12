-- uses: _weekly
SELECT * FROM target_final
