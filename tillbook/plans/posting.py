"""A single posting cycle against running stock: sync, send and record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tillbook.clocks import Clock
from tillbook.operators import reservations
from tillbook.operators.keyed import lookup_join
from tillbook.plans import recording, sync
from tillbook.plans.exchange import Gateway, dispatch, due_requests
from tillbook.plans.stock import held_stock
from tillbook.settings import Settings
from tillbook.sources.books import Books


def post_against_stock(
    books: Books,
    settings: Settings,
    gateway: Gateway,
    clock: Clock,
    backlog_only: bool = False,
) -> DataFrame:
    """Sync against running stock, send each ready transaction once, and record the replies.

    An accepted or unanswered delivery keeps its units reserved in all later runs; a rejected one
    releases them. The held_stock table lists the remaining reservations. With `backlog_only`, no
    POS lines are loaded. Each step commits separately, and a rerun sends only unsent requests.

    Returns one row per sent transaction, SKU and warehouse, with its `qty`, `stock_before` and
    `reply`. Levies and services are excluded.
    """
    run_settings = settings.at(clock)
    plan = sync.plan_sync(
        books, run_settings, running_stock=True, backlog_only=backlog_only
    )
    sync.commit_sync(books, plan, "post_against_stock", run_settings)
    requests = due_requests(books, clock).filter(isnotnull("txn_key"))
    sent = dispatch(books, gateway, requests, settings, clock).states
    recording.record_document_results(books, settings.at(clock))
    books.commit({"held_stock": held_stock(books, settings)})
    stock_levels = reservations.stock_seen(
        plan.ready_lines(), plan.supply.stock, settings
    )
    return lookup_join(
        stock_levels, sent.select("txn_key", "reply"), ["txn_key"], "inner"
    )
