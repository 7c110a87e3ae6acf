-- The chart codes of the vital signs, with the bounds of a plausible reading.
SELECT unnest(codes)::BIGINT AS itemid, vital, low, high
FROM (VALUES
    ('heartrate', [211, 220045], 0, 300),
    ('sysbp', [51, 442, 455, 6701, 220050, 220179], 0, 400),
    ('diabp', [8368, 8440, 8441, 8555, 220051, 220180], 0, 300),
    ('meanbp', [52, 443, 456, 6702, 220052, 220181, 225312], 0, 300),
    ('resprate', [615, 618, 220210, 224690], 0, 70),
    ('spo2', [646, 220277], 0, 100),
    ('glucose', [807, 811, 1529, 3744, 3745, 220621, 225664, 226537], 0, 'nan'::DOUBLE),
    ('tempc', [676, 223762], 10, 50),
    ('tempc', [678, 223761], 70, 120)
) AS rules(vital, codes, low, high)
