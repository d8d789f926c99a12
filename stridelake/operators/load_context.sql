-- uses: _weekly
SELECT * FROM load_final
