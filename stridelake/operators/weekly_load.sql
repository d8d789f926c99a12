-- uses: _weekly
SELECT * FROM weekly_load
