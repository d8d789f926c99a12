-- uses: _requests
SELECT athlete_id, effort, max_hr, activity_id, hr_zone, tier FROM selected
