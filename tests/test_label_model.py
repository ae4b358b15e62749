"""The operation model learns from every input it is given."""

from pyspark.sql import functions as F

from ledgerloom.operators import label_model as LM
from ledgerloom.plans.entities import model_lines, operation_label_model


def test_held_out_accuracy(spark, data_dir):
    lines = model_lines(spark, f"{data_dir}/sf0.1").where(F.col("label").isNotNull()).cache()
    held = F.abs(F.xxhash64("corp", "TransactionID")) % 5 == 0  # evaluation split only
    model = LM.train(lines.where(~held))
    found = {(r["label"], r["predicted"]): r["count"] for r in
             LM.predict(model, lines.where(held)).groupBy("label", "predicted").count().collect()}
    totals = {label: sum(n for (l, _), n in found.items() if l == label) for label, _ in found}
    right = {label: found.get((label, label), 0) / n for label, n in totals.items()}
    print("lines and share predicted right by operation:", totals, right)
    assert sum(found.values()) == lines.where(held).count() > 50
    assert sum(found.get((l, l), 0) for l in totals) > max(totals.values())
    assert len(right) == 2 and all(right.values())
    lines.unpersist()


def test_each_input_can_decide(spark):
    # Made-up lines in which a single input tells the operation.
    columns = ["corp", "TransactionID", "location", "AccID", "party", "memo"]
    for place in ("location", "AccID", "party", "memo"):
        rows = [["HQ", str(i), "Home", "A1", "P1", "invoice paid"] for i in range(40)]
        for i, row in enumerate(rows):
            row[columns.index(place)] = ("silage", "branding")[i % 2]
        lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).withColumn(
            "label", F.when(F.col("TransactionID").cast("int") % 2 == 0, "Feedlot").otherwise("Cow/Calf"))
        assert LM.predict(LM.train(lines), lines).where("predicted != label").count() == 0


def test_every_unlabelled_line_gets_a_prediction(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = operation_label_model(spark, root)
    unlabelled = model_lines(spark, root).where(F.col("label").isNull())
    assert out.count() == unlabelled.count()
    assert out.where(F.col("predicted").isNull()).count() == 0
    assert out.where((F.col("probability") < 0.5) | (F.col("probability") > 1.0)).count() == 0
