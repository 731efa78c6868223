"""Partition the network into equally sized regions with few links between them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.network import kernels
from waymark.network.cells import CELL_EDGES, partition_links
from waymark.plans.layout import add_global_row_numbers, repartition_by_keys
from waymark.plans.workspace import materialize


def assign_balanced_regions(
    links: DataFrame,
    positions: DataFrame | None = None,
    regions: int = 16,
    capacity: int = CELL_EDGES,
) -> DataFrame:
    """Return ``(id, region_no)`` for each link endpoint. Region sizes differ by at most one.

    Vertices are sorted by network and cell, then split into equal ranges. This assigns all but the few
    ``(network, cell)`` groups that span a range boundary. Those are partitioned by recursive bisection on their
    links, regardless of coordinates.
    """

    def partition_group(edges: pa.Table, members: pa.Table) -> pa.Table:
        ids = np.sort(members["id"].to_numpy())
        src = edges["src"].to_numpy()
        dst = edges["dst"].to_numpy()
        is_internal = np.isin(src, ids) & np.isin(dst, ids)
        tails = np.searchsorted(ids, src[is_internal])
        heads = np.searchsorted(ids, dst[is_internal])
        assignments = kernels.assign_labels_by_bisection(
            tails, heads, np.sort(members["region_no"].to_numpy())
        )
        return pa.table({"id": ids, "region_no": assignments})

    cells = partition_links(links, positions, capacity)
    group_keys = ["network", "cell"]
    owners = cells.vertices.groupBy("id", "network").agg(F.min("cell").alias("cell"))
    ranked = add_global_row_numbers(owners, [*group_keys, "id"], "rank")
    region_expr = F.expr(f"int(rank * {regions} div {max(1, ranked.count())})")
    ranked = ranked.withColumn("region_no", region_expr).drop("rank")

    groups = ranked.groupBy(*group_keys).agg(
        F.expr("min(region_no) < max(region_no) AS shared")
    )
    boundary_groups = materialize(groups.filter("shared").select(*group_keys))
    edges = repartition_by_keys(
        cells.edges.select("cell", "src", "dst").join(boundary_groups, "cell"),
        *group_keys,
    ).groupBy(*group_keys)
    members = repartition_by_keys(
        ranked.join(boundary_groups, group_keys, "left_semi"), *group_keys
    ).groupBy(*group_keys)
    assigned = ranked.join(boundary_groups, group_keys, "left_anti").select(
        "id", "region_no"
    )
    return assigned.union(
        edges.cogroup(members).applyInArrow(partition_group, "id long, region_no int")
    )
