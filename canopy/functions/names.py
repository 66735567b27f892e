"""Three-part table references and resource names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# projects/P/locations/L/K/I with K dataAgents or conversations; parts hold no '/' or whitespace.
RESOURCE_NAME = r"(?U)^projects/([^/\s]+)/locations/([^/\s]+)/(dataAgents|conversations)/([^/\s]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def table_ref_parts(c: Column | str) -> Column:
    """The parts of ``project.dataset.table`` split on '.', or null unless there are exactly three non-empty parts."""
    parts = F.split(_col(c), r"\.", -1)
    ok = (F.size(parts) == 3) & F.forall(parts, lambda p: p != "")
    return F.when(ok, parts)


def dotted_ref(ref: Column) -> Column:
    """``project.dataset.table`` of a table-reference struct; a null part prints ``None``."""
    def part(name: str) -> Column:
        return F.coalesce(ref[name], F.lit("None"))

    return F.when(ref.isNotNull(), F.concat_ws(".", part("project_id"), part("dataset_id"), part("table_id")))


def table_resource(table_ref: Column | str) -> Column:
    """``projects/P/datasets/D/tables/T`` of a valid ``P.D.T`` reference, else null."""
    p = table_ref_parts(table_ref)
    return F.when(
        p.isNotNull(),
        F.concat(F.lit("projects/"), p[0], F.lit("/datasets/"), p[1], F.lit("/tables/"), p[2]),
    )


def resource_ancestors(resource: Column) -> Column:
    """The resource and its ancestors: project, dataset, table (for table resources)."""
    m = F.regexp_extract
    project = m(resource, r"^(projects/[^/]+)", 1)
    dataset = m(resource, r"^(projects/[^/]+/datasets/[^/]+)", 1)
    return F.array_distinct(
        F.filter(F.array(resource, project, dataset), lambda x: x.isNotNull() & (x != ""))
    )


def resource_name_parts(c: Column | str) -> Column:
    """Struct of project, location, kind, id of a valid resource name (null when malformed)."""
    s = _col(c)
    ok = s.rlike(RESOURCE_NAME)

    def g(i: int) -> Column:
        return F.when(ok, F.regexp_extract(s, RESOURCE_NAME, i))

    return F.struct(ok.alias("valid"), g(1).alias("project"), g(2).alias("location"), g(3).alias("kind"), g(4).alias("id"))


def resource_name(project: Column | str, location: Column | str, kind: str, resource_id: Column | str) -> Column:
    """``projects/P/locations/L/<kind>/I`` from its parts (kind ``dataAgents`` or ``conversations``)."""
    return F.format_string(f"projects/%s/locations/%s/{kind}/%s", _col(project), _col(location), _col(resource_id))
