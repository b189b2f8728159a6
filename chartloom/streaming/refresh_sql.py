"""DuckDB SQL that diffs two full builds of the length-of-stay dataset, with and without late-arriving notes."""

from chartloom.plans.datasets_sql import LENGTH_OF_STAY_DATASET

STAY_DATASET_CHANGES = f"""
WITH timely_notes AS (SELECT * FROM note_events WHERE NOT coalesce(storetime::DATE - chartdate > 7, false)),
earlier AS ({LENGTH_OF_STAY_DATASET.replace("note_events", "timely_notes")}),
later AS ({LENGTH_OF_STAY_DATASET})
SELECT id,
    CASE WHEN id NOT IN (SELECT id FROM earlier) THEN 'inserted'
        WHEN id IN (SELECT id FROM (FROM later EXCEPT FROM earlier)) THEN 'updated' ELSE 'unchanged' END AS change_type,
    * EXCLUDE (id)
FROM later
UNION ALL SELECT id, 'deleted', * EXCLUDE (id) FROM earlier WHERE id NOT IN (SELECT id FROM later)"""
