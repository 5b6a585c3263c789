"""What a query does, read from its plan."""

import re

from pyspark.sql import DataFrame


def shuffle_keys(df: DataFrame) -> list[str]:
    """The columns by which rows are dealt out, one text per shuffle."""
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", df._jdf.queryExecution().executedPlan().toString())


def below_join(df: DataFrame, key: str) -> str:
    """The part of the plan that feeds the join on a column."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
    depth = [len(re.match(r"[ :+-]*", line)[0]) for line in lines]
    top = next(i for i, line in enumerate(lines) if re.search(rf"Join .*\({key}#\d+L? =", line))
    end = next((i for i in range(top + 1, len(lines)) if depth[i] <= depth[top]), len(lines))
    return "\n".join(lines[top + 1:end])
