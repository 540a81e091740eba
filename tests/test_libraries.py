"""The wide library matrix holds exactly the long matrix's cells, one column per label."""

from conftest import tables
from docharvest.plans import libraries


def test_wide_matrix_matches_long_matrix(spark):
    for sf in ("sf0.001", "odd"):
        root = tables(sf)
        wide = libraries.library_matrix_wide(spark, root)
        labels = wide.columns[2:]
        assert labels == sorted(labels)
        cells = {
            (r.site_id, r.library, label, r[label])
            for r in wide.collect()
            for label in labels
            if r[label] is not None
        }
        long = libraries.matrix_of(libraries.label_rows(libraries.runtime_libraries(spark, root))).collect()
        want = {(r.site_id, r.library, r.label or "(none)", r.version) for r in long if r.version is not None}
        assert cells == want
        keys = [(r.site_id, r.library) for r in wide.collect()]
        assert keys == sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1] or ""))


def test_gpu_mismatch_matches_self_join(spark):
    from pyspark.sql import functions as F

    root = tables("odd")
    m = libraries.matrix_of(libraries.label_rows(libraries.runtime_libraries(spark, root)))
    gpu = m.where(F.col("label").endswith("-gpu")).select(
        "site_id", "library", F.expr("substring(label, 1, length(label) - 4)").alias("base"), F.col("version").alias("gpu_version")
    )
    cpu = m.select("site_id", "library", F.col("label").alias("base"), F.col("version").alias("cpu_version"))
    want = gpu.join(cpu, ["site_id", "library", "base"]).where(~F.col("cpu_version").eqNullSafe(F.col("gpu_version")))
    cols = ["site_id", "library", "base", "cpu_version", "gpu_version"]
    got = libraries.gpu_cpu_version_mismatch(spark, root).select(*cols)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)
