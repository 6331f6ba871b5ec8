"""Harmonizing, repairing and screening sheet lines, against plain computations and their own laws."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from cellcohort.plans import loading, sheets
from cellcohort.schema import POPULATIONS, SHEET_TEXT_LIMITS, SUBJECT_ATTRIBUTES
from cellcohort.sources.tables import sample_sheet, warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_harmonizing_twice_changes_nothing(spark, data_root, scratch, folder):
    once = loading.harmonize_sheet(spark, f"{data_root}/{folder}", f"{scratch}/sample_sheet.parquet")
    twice = loading.harmonize_sheet(spark, scratch)
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distances_equal_a_plain_computation(spark, data_root, folder):
    found = {(r.sheet, r.line_no): r.distance for r in sheets.unusual_samples(spark, f"{data_root}/{folder}").collect()}
    groups: dict[str | None, dict] = {}
    for r in sample_sheet(spark, f"{data_root}/{folder}").collect():
        groups.setdefault(r.sample_type, {})[r.sheet, r.line_no] = [r[p] or 0 for p in POPULATIONS]
    want = {}
    for lines in groups.values():
        measured = {k: np.log(np.array(x[:-1]) / x[-1]) for k, x in lines.items() if min(x) > 0}
        want |= dict.fromkeys(lines)
        if len(measured) > 4:
            x = np.array(list(measured.values()))
            apart = x - x.mean(axis=0)
            distances = np.einsum("ij,jk,ik->i", apart, np.linalg.inv(np.cov(x.T)), apart)
            want |= dict(zip(measured, distances.tolist()))
            assert sum(found[k] for k in measured) == pytest.approx(4 * (len(x) - 1))
    assert found == {k: None if d is None else pytest.approx(d, rel=1e-6) for k, d in want.items()}


def _mended(spark, tables_dir):
    """(sheet, line_no) -> (status, attributes), line by line."""
    tables = warehouse(spark, tables_dir)
    names = {r.project_id: r.project_name for r in tables["projects"].collect()}
    stored: dict[str, set] = {}
    for r in tables["subjects"].collect():
        stored.setdefault(r.subject_name, set()).add((names.get(r.project_id), r.condition, r.age, r.sex))
    lines = {(r.sheet, r.line_no): r.asDict() for r in sample_sheet(spark, tables_dir).collect()}

    def broken(r: dict) -> bool:
        return (
            any(r[c] is None for c in ("project", "subject", "treatment"))
            or any(len((r[c] or "").rstrip(" ")) > n for c, n in SHEET_TEXT_LIMITS)
            or any(abs(r[p] or 0) >= 2**31 for p in POPULATIONS)
        )

    votes: dict[str, Counter] = {}
    for r in lines.values():
        if not broken(r):
            votes.setdefault(r["subject"], Counter())[tuple(r[c] for c in SUBJECT_ATTRIBUTES)] += 1
    want = {}
    for key, r in lines.items():
        own, known = tuple(r[c] for c in SUBJECT_ATTRIBUTES), stored.get(r["subject"]) if r["subject"] is not None else None
        mended = own
        if known:
            mended = next(iter(known))
        elif r["subject"] in votes:
            mended = min(votes[r["subject"]].items(), key=lambda v: (-v[1], [(x is not None, x) for x in v[0]]))[0]
        aside = bool(known) and len(known) > 1 or broken(r | dict(zip(SUBJECT_ATTRIBUTES, mended)))
        want[key] = ("set_aside", *own) if aside else ("kept" if mended == own else "changed", *mended)
    return want
