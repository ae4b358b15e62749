"""What keys and types entity documents usually have, and where new documents break with it.

Documents are summarised by counts that can be added up: month by month, or all at once. A *place*
is where an object stands: the document itself (``''``), or keys joined by dots; objects in an
array share the array's place.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY = ("entity string, corp string, month string, place string, key string, types array<string>, full boolean, "
           "documents bigint, objects bigint")


def _type(value) -> str:
    if value is None:
        return "null"
    kinds = ((bool, "boolean"), (str, "string"), (dict, "object"), (list, "array"))
    return next((name for kind, name in kinds if isinstance(value, kind)), "number")


def _shape(document: dict) -> tuple[dict, dict]:
    """Objects per place, and per place and key how many objects have it and the types it holds."""
    objects, keys = defaultdict(int), defaultdict(lambda: [0, set()])
    left = [("", document)]
    while left:
        place, value = left.pop()
        if isinstance(value, list):
            left += [(place, v) for v in value if isinstance(v, (dict, list))]
            continue
        objects[place] += 1
        for key, inner in value.items():
            held = keys[place, key]
            held[0] += 1
            held[1].add(_type(inner))
            if isinstance(inner, (dict, list)):
                left.append((f"{place}.{key}" if place else key, inner))
    return objects, keys


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = defaultdict(lambda: [0, 0])
        for *own, payload in zip(*(c.to_pylist() for c in batch.columns)):
            try:
                document = json.loads(payload or "")
            except ValueError:
                continue
            if isinstance(document, dict):
                objects, keys = _shape(document)
                found = [((place, None, (), True), n) for place, n in objects.items()]
                found += [((p, k, tuple(sorted(types)), n == objects[p]), n) for (p, k), (n, types) in keys.items()]
                for what, n in found:
                    total = sums[*own, *what]
                    total[0] += 1
                    total[1] += n
        if sums:
            rows = [[*what, *total] for what, total in sums.items()]
            types = [pa.string()] * 5 + [pa.list_(pa.string()), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in SUMMARY.split(", ")])


def summarise(records: DataFrame) -> DataFrame:
    """Counts per entity, company, month and place (``key`` is null), and per key of a place: of
    documents, and of objects. Keys are told apart by the ``types`` that a document holds there and
    by whether all of its objects at the place have the key (``full``).

    ``records`` has ``entity``, ``corp``, ``month`` and ``payload``; what is not a JSON object is left out."""
    parts = records.select("entity", "corp", "month", "payload").mapInArrow(_summaries, SUMMARY)
    return parts.groupBy(*[c.split()[0] for c in SUMMARY.split(", ")][:-2]).agg(F.sum("documents").alias("documents"), F.sum("objects").alias("objects"))


def drift(summary: DataFrame) -> DataFrame:
    """Where documents break with all documents of the same entity in earlier months.

    ``missing``: an object lacks a key that every earlier object at its place had. ``new_type``: a key
    holds a type that it never held before, though it occurred. Returns ``entity, corp, month, path,
    problem``, the ``documents`` that show it and the ``evidence``: earlier objects at the place, for a
    new type those with the key."""
    place, key = ["entity", "place"], ["entity", "place", "key"]
    path = F.concat_ws(".", F.when(F.col("place") != "", F.col("place")), "key").alias("path")
    places, keys = summary.where("key is null"), summary.where("key is not null")
    objects = places.groupBy(*place, "month").agg(F.sum("objects").alias("n"))
    having = keys.groupBy(*key, "month").agg(F.sum("objects").alias("having"))

    # A key is expected until the first month in which some object lacks it.
    months = objects.join(having.select(*key).distinct(), place).join(having, [*key, "month"], "left")
    lacking = F.coalesce("having", F.lit(0)) < F.col("n")
    broken = (months.groupBy(*key).agg(F.min(F.when(lacking, F.col("month"))).alias("broken"), F.collect_list(F.struct("month", "n")).alias("all"))
              .withColumn("evidence", F.aggregate(F.filter("all", lambda m: m.month < F.col("broken")), F.lit(0).cast("bigint"), lambda s, m: s + m.n))
              .where("evidence > 0").select(*key, F.col("broken").alias("month"), "evidence"))
    full = keys.where("full").groupBy(*key, "month", "corp").agg(F.sum("documents").alias("full"))
    missing = (broken.join(places.groupBy(*place, "month", "corp").agg(F.sum("documents").alias("all")), [*place, "month"])
               .join(full, [*key, "month", "corp"], "left")
               .withColumn("documents", F.col("all") - F.coalesce("full", F.lit(0))).where("documents > 0")
               .select("entity", "corp", "month", path, F.lit("missing").alias("problem"), "documents", "evidence"))

    first = (keys.select(*key, "month", F.explode("types").alias("type")).groupBy(*key, "type").agg(F.min("month").alias("since"))
             .groupBy(*key).agg(F.min("since").alias("start"), F.map_from_entries(F.collect_list(F.struct("type", "since"))).alias("since"))
             .where("size(since) > 1"))
    earlier = having.select(*key, F.col("month").alias("_earlier"), "having")
    new = (keys.join(first, key).where("month > start").where(F.exists("types", lambda t: F.element_at("since", t) == F.col("month")))
           .groupBy(*key, "month", "corp").agg(F.sum("documents").alias("documents")))
    seen = (new.select(*key, "month").distinct().join(earlier, key).where("_earlier < month")
            .groupBy(*key, "month").agg(F.sum("having").alias("evidence")))
    return missing.unionByName(new.join(seen, [*key, "month"]).select(
        "entity", "corp", "month", path, F.lit("new_type").alias("problem"), "documents", "evidence"))
