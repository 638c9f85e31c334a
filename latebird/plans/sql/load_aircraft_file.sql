-- The last good line of each tail number, typed.
-- with: planes = delivered_planes, typed_planes
SELECT * FROM typed_planes
