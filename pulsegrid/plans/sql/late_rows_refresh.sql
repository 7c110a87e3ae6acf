-- Hourly vitals from all rows, marking the stays that have a late one.
-- needs: hourly_vitals
SELECT *, EXISTS (
    FROM chartevents AS entry
    WHERE entry.icustay_id = hourly_vitals.icustay_id AND storetime > charttime + INTERVAL 6 HOUR
) AS refreshed
FROM hourly_vitals
