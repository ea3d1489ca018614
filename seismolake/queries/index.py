"""Query registry: the public functions of this package's query modules, keyed by name."""

import inspect

from seismolake.queries import (
    estimates,
    events,
    feed,
    lake,
    runs,
    sequences,
    streams,
    warehouse,
)

QUERIES = {
    name: function
    for module in (feed, lake, warehouse, runs, events, sequences, streams, estimates)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
