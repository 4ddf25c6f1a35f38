"""DuckDB SQL reference queries for ``plans.runs``."""


def _weighted_mean(column: str) -> str:
    return f"sum({column} * n_examples) FILTER (isfinite({column})) / sum(n_examples) FILTER (isfinite({column}))"


EPOCHS = f"""
batches AS (
    SELECT *, isfinite(seconds) AND seconds > 0 AS is_timed FROM training_history
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, split, batch_no ORDER BY logged_at DESC) = 1
        AND n_examples > 0
),
epochs AS (
    SELECT run_id, epoch, split, count(*) AS n_batches, CAST(sum(n_examples) AS BIGINT) AS n_examples,
           {_weighted_mean("loss")} AS loss, {_weighted_mean("accuracy")} AS accuracy, sum(seconds) FILTER (is_timed) AS seconds,
           sum(n_examples) FILTER (is_timed) / sum(seconds) FILTER (is_timed) AS examples_per_second
    FROM batches GROUP BY ALL
)"""

EPOCH_SUMMARY = f"WITH {EPOCHS} FROM epochs"

BEST_EPOCH = f"""
WITH {EPOCHS},
marked AS (
    SELECT run_id, epoch, loss, loss IS NOT NULL AND coalesce(min(loss) OVER earlier - loss > 1e-9, true) AS improved
    FROM epochs WHERE split = 'train'
    WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
stops AS (
    SELECT *, max(epoch) FILTER (improved) OVER (PARTITION BY run_id ORDER BY epoch) AS best_epoch,
           count(*) FILTER (NOT improved) OVER (PARTITION BY run_id ORDER BY epoch ROWS 9 PRECEDING) = 10 AS stop
    FROM marked
)
FROM stops QUALIFY epoch <= coalesce(min(epoch) FILTER (stop) OVER (PARTITION BY run_id), epoch)"""
