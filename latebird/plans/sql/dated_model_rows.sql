-- The model table with each flight's date.
-- with: located_features
SELECT * FROM located_features WHERE COLUMNS(*) IS NOT NULL
