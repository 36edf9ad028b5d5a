"""Capture and inspect the Spark physical plans executed by a block of code."""

import re
from contextlib import contextmanager


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with each action's final plan, in the formatted explain mode."""
    plans = []
    original_mode = spark.conf.get("spark.sql.ui.explainMode")
    listener_bus = spark._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    spark.conf.set("spark.sql.ui.explainMode", "formatted")
    try:
        yield plans
    finally:
        spark.conf.set("spark.sql.ui.explainMode", original_mode)
    plans += [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_execution_id
    ]


def find_plan_nodes(plans, node_type, *patterns):
    """Return the descriptions of executed ``node_type`` nodes that match every regex in ``patterns``."""
    nodes = []
    for plan in plans:
        tree = re.sub(
            r"(?m)^( *)\+- == Initial Plan ==\n(?:\1 .*\n)*",
            "",
            plan.partition("\n\n")[0] + "\n",
        )
        for node_id in re.findall(rf"\b{node_type} \((\d+)\)", tree):
            nodes += re.findall(rf"(?ms)^\({node_id}\) {node_type}.*?\n\n", plan)
    return [
        node for node in nodes if all(re.search(pattern, node) for pattern in patterns)
    ]
