import os
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from jobmart.session import build_session
from jobmart.sources.zones import Zone
from tests import awkward
from tests.support import Lake, JobResult


def pytest_addoption(parser):
    parser.addoption(
        "--lakes",
        default="sf0.01,awkward,empty",
        help="the lakes to compare results on: awkward, awkward-<seed>, empty or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "lake" in metafunc.fixturenames:
        metafunc.parametrize(
            "lake", metafunc.config.getoption("lakes").split(","), indirect=True
        )


def pytest_collection_modifyitems(items):
    """Tests of shared results come first, so that no job is still running when later ones change the session."""
    items.sort(key=lambda test: "result" not in test.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
        # Far from UTC, to show that no result depends on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def open_lake(tmp_path_factory):
    opened = {}

    def create(name):
        kind, _, seed = name.partition("-")
        if kind in ("awkward", "empty"):
            tables = (
                awkward.generate_tables(int(seed or 0))
                if kind == "awkward"
                else awkward.HEADER_ONLY_TABLES
            )
            return Lake.of(tmp_path_factory.mktemp(kind), **tables)
        if "TEST_DATA_DIR" not in os.environ:
            pytest.exit(
                f"set TEST_DATA_DIR to the folder that holds {name}, or choose other --lakes",
                returncode=4,
            )
        return Lake(os.path.join(os.environ["TEST_DATA_DIR"], name))

    def open_once(name):
        if name not in opened:
            opened[name] = create(name)
        return opened[name]

    return open_once


@pytest.fixture
def lake(request, open_lake):
    """Each of the lakes in turn."""
    return open_lake(request.param)


def _get_test_job(test):
    """The job that a test is parametrised or marked with."""
    return (
        test.callspec.params.get("job")
        or test.get_closest_marker("result_of").kwargs["job"]
    )


@pytest.fixture(scope="session")
def all_results(request, spark, open_lake, tmp_path_factory):
    """Jobs on small lakes mostly wait for their own stages, so those of all selected tests run several at a time."""

    def run(job, folder, output):
        rows = job(
            spark,
            folder,
            **({"output": output} if "output" in signature(job).parameters else {}),
        )
        return JobResult(rows.toArrow(), Zone(spark, output))

    tests = [test for test in request.session.items if "result" in test.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (job, lake): pool.submit(
                run,
                job,
                open_lake(lake).folder,
                str(tmp_path_factory.mktemp(job.__name__)),
            )
            for job, lake in dict.fromkeys(
                (_get_test_job(test), test.callspec.params["lake"]) for test in tests
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, lake, all_results):
    """What the test's job returned and wrote for the lake."""
    return all_results[
        _get_test_job(request.node), request.node.callspec.params["lake"]
    ].result()


@pytest.fixture
def awkward_lake(open_lake):
    return open_lake("awkward")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Changes session settings for one test."""
    previous = {}

    def change(values):
        for name, value in values.items():
            previous.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield change
    for name, value in previous.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
