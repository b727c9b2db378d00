"""Each job with an SQL statement of its result matches it, as a multiset, on real and odd tables.

The statements are the ``<job>.sql`` files kept beside the code of each job.
"""

from importlib import resources

import pytest

from helpers import assert_same_multiset
from tableforge import jobs
from tableforge.reference_sql import load

PACKAGES = ("tableforge.plans", "tableforge.operators", "tableforge.sources", "tableforge.streaming")
CASES = sorted(
    (entry.name[: -len(".sql")], package)
    for package in PACKAGES
    for entry in resources.files(package).iterdir()
    if entry.name.endswith(".sql")
)


def test_every_reference_file_names_a_job():
    assert CASES, "no reference SQL found"
    assert [name for name, _ in CASES if not hasattr(jobs, name)] == []


@pytest.mark.parametrize("name,package", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name, package):
    data_dir = request.getfixturevalue(which)
    assert_same_multiset(getattr(jobs, name)(spark, data_dir), data_dir, load(package, name))
