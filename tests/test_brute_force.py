"""Spark jobs against plain-Python versions of the same rules."""

import pytest

from flatspark.plans import fixed_width_jobs, people_jobs
from tests import brute

SCALES = ["sf0.01", "odd"]


def _folder(root, scale):
    return f"{root.rstrip('/')}/{scale}"


@pytest.mark.parametrize("scale", SCALES)
def test_fixed_width_to_csv(spark, data_root, scale, tmp_out):
    folder = _folder(data_root, scale)
    rows = fixed_width_jobs.fixed_width_to_csv(spark, folder, output_dir=tmp_out).collect()
    got = {(r.file_id, r.line_no): (r.is_header, list(r.fields), r.csv_record) for r in rows}
    assert got == brute.converted_rows(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_person_csv_scan(spark, data_root, scale):
    folder = _folder(data_root, scale)
    df = people_jobs.person_csv_scan(spark, folder)
    got = sorted(tuple(r) for r in df.collect())
    cols = df.columns
    want = sorted(tuple(d[c] for c in cols) for d in brute.people_records(folder))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_person_upsert(spark, data_root, scale, tmp_out):
    folder = _folder(data_root, scale)
    df = people_jobs.person_upsert(spark, folder, target=f"{tmp_out}/target")
    got = {r.person_id: tuple(r)[1:] for r in df.collect()}
    assert got == brute.current_people(folder)
    again = people_jobs.person_upsert(spark, folder, target=f"{tmp_out}/target")
    assert {r.person_id: tuple(r)[1:] for r in again.collect()} == got


@pytest.mark.parametrize("scale", SCALES)
def test_late_person_updates(spark, data_root, scale):
    folder = _folder(data_root, scale)
    got = {tuple(r) for r in people_jobs.late_person_updates(spark, folder).collect()}
    assert got == brute.late_updates(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_person_delivery_diff(spark, data_root, scale):
    folder = _folder(data_root, scale)
    got = {tuple(r) for r in people_jobs.person_delivery_diff(spark, folder).collect()}
    assert got == brute.delivery_diff(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_person_link_components(spark, data_root, scale):
    from flatspark.plans import privacy

    folder = _folder(data_root, scale)
    got = {r.person_id: (r.component, r.size) for r in privacy.person_link_components(spark, folder).collect()}
    assert got == brute.link_components(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_malformed_csv_quarantine(spark, data_root, scale, tmp_out):
    folder = _folder(data_root, scale)
    got = {tuple(r) for r in people_jobs.malformed_csv_quarantine(spark, folder, output_dir=tmp_out).collect()}
    assert got == brute.malformed_lines(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_plaintext_leak_check(spark, data_root, scale):
    from flatspark.plans import privacy

    folder = _folder(data_root, scale)
    got = {tuple(r) for r in privacy.plaintext_leak_check(spark, folder).collect()}
    assert got == brute.leaks(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_person_column_profile(spark, data_root, scale):
    folder = _folder(data_root, scale)
    got = {r.column_name: tuple(r)[1:] for r in people_jobs.person_column_profile(spark, folder).collect()}
    assert got == brute.column_profile(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_anonymize_fixed_width(spark, data_root, scale, tmp_out):
    folder = _folder(data_root, scale)
    rows = fixed_width_jobs.anonymize_fixed_width(spark, folder, output_dir=tmp_out).collect()
    got = {(r.file_id, r.line_no): (r.is_header, list(r.fields), r.csv_record) for r in rows}
    assert got == brute.anonymized_fixed_width(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_field_top_values_and_distinct(spark, data_root, scale):
    from flatspark.plans import reports

    folder = _folder(data_root, scale)
    assert {tuple(r) for r in reports.field_top_values(spark, folder).collect()} == brute.top_values(folder)
    exact = brute.distinct_counts(folder)
    for r in reports.field_distinct_approx(spark, folder).collect():
        want = exact[(r.layout_id, r.field_no)]
        assert (abs(r.approx_distinct - want) <= 1) if want < 1000 else (abs(r.approx_distinct - want) <= 0.05 * want)


@pytest.mark.parametrize("scale", SCALES)
def test_privacy_reports(spark, data_root, scale):
    from flatspark.plans import privacy

    folder = _folder(data_root, scale)
    got = {r.column_name: (r.digests, r.reversible, r.share) for r in privacy.pseudonym_reversal_audit(spark, folder).collect()}
    assert got == brute.reversal_audit(folder)
    assert {tuple(r) for r in privacy.quasi_identifier_groups(spark, folder).collect()} == brute.quasi_groups(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_people_reports(spark, data_root, scale):
    from flatspark.plans import privacy, reports

    folder = _folder(data_root, scale)
    drift = {r.file_id: (list(r.columns), list(r.added), list(r.missing), r.drifted)
             for r in people_jobs.person_header_drift(spark, folder).collect()}
    assert drift == brute.header_drift(folder)
    exact = brute.persons_per_source_month(folder)
    got = {(r.source, r.month): (r.records, r.approx_persons) for r in reports.approx_distinct_persons(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (records, approx) in got.items():
        want_records, want = exact[k]
        assert records == want_records
        assert (abs(approx - want) <= 1) if want < 1000 else (abs(approx - want) <= 0.03 * want)
    r = privacy.cross_format_pseudonym_match(spark, folder).first()
    assert tuple(r) == brute.cross_format_pairs(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_person_snapshot_asof(spark, data_root, scale):
    import datetime as dt

    folder = _folder(data_root, scale)
    as_of = "2026-03-15 12:00:00"
    got = {r.person_id: tuple(r)[1:] for r in people_jobs.person_snapshot_asof(spark, folder, as_of=as_of).collect()}
    assert got == brute.current_people(folder, as_of=dt.datetime(2026, 3, 15, 12, 0, 0))


def test_review_sample_is_reproducible_and_sized(spark, sf001):
    a = {tuple(r) for r in people_jobs.review_sample(spark, sf001, fraction=0.2, seed=3).collect()}
    b = {tuple(r) for r in people_jobs.review_sample(spark, sf001, fraction=0.2, seed=3).collect()}
    c = {tuple(r) for r in people_jobs.review_sample(spark, sf001, fraction=0.2, seed=4).collect()}
    n = people_jobs.person_csv_scan(spark, sf001).count()
    assert a == b and a != c
    assert abs(len(a) - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5
    full = {(r.file_id, r.line_no): tuple(r) for r in people_jobs.anonymize_csv(spark, sf001).select(
        "file_id", "line_no", "first_name", "last_name", "address", "email", "status").collect()}
    assert all(full[(r[0], r[1])] == r for r in a)
