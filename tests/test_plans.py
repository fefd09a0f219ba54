"""Physical-plan properties the cohort build relies on at scale."""

from aidlens.plans import cohort_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_plan_pushes_filters_and_prunes(spark, small_dir):
    plan = _plan(cohort_jobs.build_cohort_staging(spark, small_dir))
    assert "EqualTo(proceso,FUAS)" in plan                      # track filter reaches the scan
    assert "BroadcastHashJoin" in plan                          # bounded catalog is broadcast
    assert "ReadSchema: struct<anio:int,mrun:string,beneficio_beca_fscu:string>" in plan  # awards pruned
    assert plan.count("HashAggregate") >= 2                     # roll-ups aggregate before their shuffle


def test_rate_query_reads_only_needed_columns(spark, small_dir):
    plan = _plan(cohort_jobs.benefit_rate_by_quintile(spark, small_dir))
    schemas = [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas, plan
    for unneeded in ("mrun", "nombre_region", "beneficios_validos", "nem"):
        assert all(f"{unneeded}:" not in s for s in schemas), schemas
