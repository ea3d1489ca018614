"""Cluster events into source zones with k-means on the sphere, avoiding an antimeridian split."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.functions.geo import AXES, cartesian, has_valid_coordinates, grid_cell
from seismolake.operators.columns import computed_once
from seismolake.operators.events import EVENT_KEY, get_current_events
from seismolake.session import materialize


def get_epicentres(records: DataFrame) -> DataFrame:
    """Return events with valid coordinates, adding ``x``, ``y`` and ``z`` on the unit sphere."""
    return (
        get_current_events(records, "lon", "lat")
        .where(has_valid_coordinates())
        .withColumns(cartesian(1.0))
    )


def fit(
    events: DataFrame, zones: int = 40, cell_degrees: float = 0.25, seed: int = 1
) -> DataFrame:
    """Return up to ``zones`` cluster centres as ``zone_no``, ``centre_lon`` and ``centre_lat``.

    Events are pre-aggregated into small grid cells, about a million at most. K-means runs on the
    cell centroids, weighted by event count, so iteration cost does not grow with the catalogue.
    """
    centroid = array_to_vector(F.array(*map(F.avg, AXES)))
    cells = materialize(
        events.groupBy(*grid_cell(cell_degrees)).agg(
            centroid.alias("features"), F.count("*").alias("events")
        )
    )
    centres = np.empty((0, len(AXES)))
    if not cells.isEmpty():
        kmeans = KMeans(k=zones, weightCol="events", maxIter=20, tol=1e-3, seed=seed)
        centres = np.array(kmeans.fit(cells).clusterCenters())
    x, y, z = centres.T
    table = {
        "zone_no": np.arange(len(centres), dtype=np.int32),
        "centre_lon": np.degrees(np.arctan2(y, x)),
        "centre_lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
    }
    return events.sparkSession.createDataFrame(pa.table(table))


def assign_clusters(events: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each event to its nearest centre, inlining the few centres to avoid a shuffle."""
    zones = centres.selectExpr("*", "centre_lon AS lon", "centre_lat AS lat")
    centre_table = zones.withColumns(cartesian(1.0)).toArrow()
    dot_products = (
        f"x * {centre['x']!r}D + y * {centre['y']!r}D + z * {centre['z']!r}D"
        for centre in centre_table.to_pylist()
    )
    similarities = F.expr(f"array({', '.join(dot_products)})").cast("array<double>")
    nearest = F.array_position(similarities, F.array_max(similarities)).cast("int")
    return computed_once(events, nearest=nearest).select(
        *EVENT_KEY,
        *(
            F.element_at(F.lit(centre_table[name].to_numpy()), F.col("nearest")).alias(
                name
            )
            for name in centres.columns
        ),
    )
