-- uses: _requests
SELECT * FROM validated
