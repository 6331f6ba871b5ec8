"""The adjusted responder comparison against plain least squares with all constants as columns."""

from __future__ import annotations

import numpy as np
import pytest

from cellcohort.operators.regression import adjusted_effects
from cellcohort.plans import sheets
from cellcohort.schema import POPULATIONS
from cellcohort.sources.tables import sample_sheet


def _plain(rows: list[tuple]) -> tuple[float | None, float | None]:
    """Effect and standard error from rows (project, sex, time, subject, age, response, y)."""
    project, sex, time, subject, age, response, y = zip(*rows)
    constants = [np.array([v == level for v in column], float) for column in (project, sex, time) for level in sorted(set(column))]
    others, z, y = np.column_stack([np.array(age, float), *constants]), np.array(response, float), np.array(y)
    z = z - others @ np.linalg.lstsq(others, z, rcond=1e-10)[0]
    if z @ z < 1e-8:
        return None, None
    y = y - others @ np.linalg.lstsq(others, y, rcond=1e-10)[0]
    effect = z @ y / (z @ z)
    scores = {s: 0.0 for s in subject}
    for s, u in zip(subject, z * (y - effect * z)):
        scores[s] += u
    return effect, np.sqrt(sum(u * u for u in scores.values())) / (z @ z)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_comparison_equals_plain_least_squares(spark, data_root, folder):
    rows = []
    for r in sample_sheet(spark, f"{data_root}/{folder}").where("treatment = 'tr1' and condition = 'melanoma' and sample_type = 'PBMC'").collect():
        given, counts = (r.project, r.sex, r.time_from_treatment_start, r.subject, r.age), [r[p] for p in POPULATIONS]
        if r.response in ("y", "n") and None not in given and None not in counts and sum(counts):
            rows.append((*given, float(r.response == "y"), [100 * c / sum(counts) for c in counts]))
    found = sheets.adjusted_comparison(spark, f"{data_root}/{folder}").collect()
    assert [r.population for r in found] == list(POPULATIONS)
    for k, r in enumerate(found):
        effect, error = _plain([(*x[:-1], x[-1][k]) for x in rows]) if rows else (None, None)
        assert (r.n, r.subjects) == (len(rows), len({x[3] for x in rows}))
        assert (r.effect, r.std_error) == (effect and pytest.approx(effect, rel=1e-6), error and pytest.approx(error, rel=1e-6))
    if effect is not None:
        assert sum(r.effect for r in found) == pytest.approx(0, abs=1e-9)


def test_known_effects_of_repeated_samples_are_recovered(spark):
    # Made-up subjects with three samples each; the outcome is 2 higher for responders, whatever the project.
    draw, rows = np.random.default_rng(3), []
    for subject in range(300):
        response, project, age, own = subject % 2, f"p{draw.integers(9)}", int(draw.integers(20, 80)), draw.normal()
        rows += [(project, "FM"[subject % 3 // 2], t, f"s{subject}", age, response, 2.0 * response + age / 9 + int(project[1]) + own + t) for t in range(3)]
    ddl = "project string, sex string, time int, subject string, age int, response int, y double"
    fit = lambda found: adjusted_effects(spark.createDataFrame(found, ddl), ["y"], "response", ["age"], ["sex", "time"], "project", "subject").first()
    r = fit(rows)
    assert (r.effect, r.std_error) == (pytest.approx(_plain(rows)[0]), pytest.approx(_plain(rows)[1]))
    assert abs(r.effect - 2) < 4 * r.std_error < 1 and r.p_value < 1e-6
    again = fit(rows * 2)
    assert (again.effect, again.std_error, again.n, again.clusters) == (pytest.approx(r.effect), pytest.approx(r.std_error), 1800, 300)
    alone = fit([x for x in rows if x[5] == 1])
    assert (alone.effect, alone.std_error, alone.p_value, alone.clusters) == (None, None, None, 150)
    assert fit([]).effect is None
