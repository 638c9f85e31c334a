-- The register after a delivery, with what happened to each aircraft.
-- with: typed_planes, load_aircraft_file
WITH changed AS (FROM load_aircraft_file EXCEPT FROM typed_planes)
SELECT *, if(tailnum IN (SELECT tailnum FROM planes), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM typed_planes WHERE tailnum NOT IN (SELECT tailnum FROM changed)
