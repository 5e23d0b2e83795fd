"""Shared Spark session and table fixtures."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from inspect import signature
from pathlib import Path
from tempfile import mkdtemp

import pytest

from tests.messy import generate_messy_tables
from tests.tables import write_tables
from tillbook import Books
from tillbook.session import build_session

TEST_FUTURE_KEY = pytest.StashKey[Future]()


def is_parallel_safe(item):
    """Return whether a test uses Spark and has no per-test fixture that could patch or reconfigure it."""
    argnames = (mark.args[0] for mark in item.iter_markers("parametrize"))
    param_names = {
        name
        for names in argnames
        for name in ([names] if isinstance(names, str) else names)
    }
    fixture_defs = item._fixtureinfo.name2fixturedefs
    fixtures = [fixture_defs[name][-1] for name in fixture_defs.keys() - param_names]
    all_shared = all(
        fixture.scope != "function" and not fixture.params for fixture in fixtures
    )
    return (
        "spark" in fixture_defs
        and all_shared
        and "request" not in signature(item.function).parameters
    )


@pytest.fixture(scope="module", autouse=True)
def run_side_by_side(request):
    """Run a module's parallel-safe tests concurrently up front, since each mostly waits on Spark."""
    kwargs_by_item = {}
    for item in request.session.items:
        if item.module is request.module and is_parallel_safe(item):
            params = item.callspec.params if hasattr(item, "callspec") else {}
            fixture_names = signature(item.function).parameters.keys() - params.keys()
            kwargs_by_item[item] = params | {
                name: request.getfixturevalue(name) for name in fixture_names
            }
    with ThreadPoolExecutor(4) as pool:
        for item, kwargs in kwargs_by_item.items():
            item.stash[TEST_FUTURE_KEY] = pool.submit(item.function, **kwargs)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a test that already ran in the thread pool."""
    if TEST_FUTURE_KEY in pyfuncitem.stash:
        pyfuncitem.stash[TEST_FUTURE_KEY].result()
        return True
    return None


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session with cross joins disabled and a time zone with a DST transition in the data."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # On tables this small, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample dataset for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def new_folder(tmp_path_factory):
    """Return a thread-safe factory for empty temporary directories."""
    root = tmp_path_factory.mktemp("tables")
    return lambda: Path(mkdtemp(prefix="t", dir=root))


@pytest.fixture(scope="session")
def make_books(spark, new_folder):
    """Return a factory that builds `Books` from rows, with a state directory. Omitted tables are empty."""

    def make(**tables):
        return Books(spark, write_tables(new_folder(), **tables), str(new_folder()))

    return make


@pytest.fixture(scope="session")
def add_rows(make_books):
    """Return a helper that appends rows to `Books` source tables, simulating POS and ERP writes."""

    def append_rows(books, **tables):
        incoming = make_books(**tables)
        books.commit(append={table: incoming[table] for table in tables})

    return append_rows


@pytest.fixture
def configured(spark):
    """Return a context manager that overrides session config and restores it on exit."""

    @contextmanager
    def override_conf(settings):
        original_settings = {key: spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def many_partitions(configured):
    """Disable AQE coalescing so small shuffles keep eight partitions and groups span tasks."""
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
