-- needs: stay_features
SELECT * EXCLUDE (horizon) FROM stay_features WHERE horizon = 12
