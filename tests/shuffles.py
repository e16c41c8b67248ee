"""What an executed plan has shuffled and joined."""


def total(plan, node, metric):
    """The sum of ``metric`` over all nodes of the class ``node``."""
    kind = plan.getClass().getSimpleName()
    own = plan.metrics().apply(metric).value() if kind == node else 0
    below = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else [
        plan.children().apply(k) for k in range(plan.children().size())]
    return own + sum(total(x, node, metric) for x in below)


def shuffled_rows(df):
    return total(df._jdf.queryExecution().executedPlan(), "ShuffleExchangeExec", "shuffleRecordsWritten")


def joined_rows(df):
    return total(df._jdf.queryExecution().executedPlan(), "SortMergeJoinExec", "numOutputRows")
