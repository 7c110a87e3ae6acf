-- Every chart row under a vital-sign code, with its reading if that is plausible.
-- needs: vital_codes
SELECT chartevents.*, vital,
       CASE WHEN valuenum > low AND (valuenum < high OR (vital = 'spo2' AND valuenum = high))
            THEN if(itemid IN (678, 223761), (valuenum - 32) / 1.8, valuenum)
       END AS reading
FROM chartevents JOIN vital_codes USING (itemid)
