"""Shaping output tables: tenant stamps, fixed schemas, columns to rows and back.

Each canonical table has one fixed schema.  ``conform`` produces it in a
single ``select`` (one projection, not one ``withColumn`` per column), with
safe casts so a bad value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Schema = Sequence[tuple[str, str]]


def conform(df: DataFrame, schema: Schema, mappings: Mapping[str, Column] | None = None) -> DataFrame:
    """Select exactly the schema's columns, in order and type.

    A column comes from its mapping, else the same-named input column
    (case-insensitive), else NULL.  Casts use ``try_cast`` so values that
    do not fit become NULL.
    """
    mappings = dict(mappings or {})
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name, dtype in schema:
        if name in mappings:
            expr = mappings[name]
        elif name.lower() in present:
            expr = F.col(present[name.lower()])
        else:
            expr = F.lit(None)
        field = df.schema[present[name.lower()]] if name not in mappings and name.lower() in present else None
        if field is not None and field.dataType.simpleString() == dtype:
            cols.append(expr.alias(name))
        else:
            cols.append(expr.try_cast(dtype).alias(name))
    return df.select(*cols)


def stamp_tenant(df: DataFrame, groupid: str | None = None, client_ds_id: int | None = None) -> DataFrame:
    """Set the tenant (``groupid``) and feed (``client_ds_id``) columns.

    Without arguments the row's own values are kept (they are checked to
    exist).  A feed id of -1 also keeps each row's own feed id, which is how
    a spec covering several feeds of one tenant is stamped.
    """
    updates: dict[str, Column] = {}
    if groupid is not None:
        updates["groupid"] = F.lit(groupid)
    elif "groupid" not in df.columns:
        raise ValueError("no groupid to stamp")
    if client_ds_id is not None and client_ds_id != -1:
        updates["client_ds_id"] = F.lit(client_ds_id).cast("int")
    elif "client_ds_id" not in df.columns:
        raise ValueError("no client_ds_id to stamp")
    return df.withColumns(updates) if updates else df


def unpivot_groups(df: DataFrame, ids: Sequence[str], groups: Mapping[str, Sequence[Column]], label: str, names: Sequence[str]) -> DataFrame:
    """Repeated groups of columns as rows: one row per input row and group, with the group's label and its values as ``names``.

    A group whose values are all NULL gives a row too.
    """
    rows = [F.struct(F.lit(name).alias(label), *(value.alias(n) for n, value in zip(names, values, strict=True))) for name, values in groups.items()]
    return df.select(*ids, F.inline(F.array(*rows)))
