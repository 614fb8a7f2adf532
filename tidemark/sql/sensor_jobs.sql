-- Named SQL jobs over the sensor topic.  Each job starts at a "-- job: <name>"
-- line; statements end with ";" at the end of a line.  ${...} names are job
-- settings filled in by the runner, and $$ stands for a literal dollar sign.
-- The topic's records are registered by the runner as the view sensor_topic
-- (cluster, topic, kafka_partition, kafka_offset, kafka_ts, value), one row
-- per record.

-- job: sensor_sql_insert
CREATE OR REPLACE TEMPORARY VIEW s1_fields AS
SELECT kafka_partition, kafka_offset, split(value, ',') AS f
FROM sensor_topic
WHERE cluster = '${cluster}' AND topic = '${topic}' AND value IS NOT NULL;

CREATE OR REPLACE TEMPORARY VIEW s1_typed AS
SELECT kafka_partition, kafka_offset, size(f) AS n,
       regexp_replace(f[0], '^"(.*)"$$', '$$1') AS id,
       regexp_replace(f[1], '^"(.*)"$$', '$$1') AS ts_text,
       regexp_replace(f[2], '^"(.*)"$$', '$$1') AS vc_text
FROM s1_fields;

CREATE OR REPLACE TEMPORARY VIEW s1 AS
SELECT kafka_partition, kafka_offset, id,
       try_cast(ts_text AS BIGINT) AS ts, try_cast(vc_text AS INT) AS vc
FROM s1_typed
WHERE n = 3 AND ts_text RLIKE '^[+-]?[0-9]+\\z' AND vc_text RLIKE '^[+-]?[0-9]+\\z'
  AND try_cast(ts_text AS BIGINT) IS NOT NULL AND try_cast(vc_text AS INT) IS NOT NULL;

CREATE TABLE ${sink} (kafka_partition INT, kafka_offset BIGINT, id STRING, ts BIGINT, vc INT)
USING parquet LOCATION '${sink_location}' TBLPROPERTIES ('tidemark.result' = 'true');

INSERT INTO ${sink} SELECT * FROM s1;
