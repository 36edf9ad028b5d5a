"""Run the queries required by a test module."""

from concurrent.futures import ThreadPoolExecutor

from readloom.queries import discover_queries

QUERIES = discover_queries()

# Each query uses only about one core on small datasets, so run several concurrently.
_MAX_CONCURRENT_QUERIES = 5


def submit_selected_queries(request, spark, data_dir):
    """Run the ``query`` of each selected parametrized test in the module; return Arrow table futures by query name."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    query_names = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
        return {
            name: pool.submit(
                lambda name: QUERIES[name](spark, str(data_dir)).toArrow(), name
            )
            for name in query_names
        }
