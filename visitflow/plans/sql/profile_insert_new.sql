WITH fresh AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY batch_pos) AS rn
                 FROM profile_inserts WHERE _id NOT IN (SELECT _id FROM profiles))
  WHERE rn = 1
)
SELECT _id, platform, name, introduce, batch_pos FROM fresh
