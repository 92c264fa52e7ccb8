WITH fresh AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY batch_pos) AS rn
                 FROM profile_inserts WHERE _id NOT IN (SELECT _id FROM profiles))
  WHERE rn = 1
)
SELECT i._id, i.platform, i.name, i.introduce, i.batch_pos,
       CASE WHEN i._id IN (SELECT _id FROM profiles) THEN 'exists' ELSE 'repeated' END AS reason
FROM profile_inserts i
WHERE i.batch_pos NOT IN (SELECT batch_pos FROM fresh)
