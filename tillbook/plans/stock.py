"""Stock available for allocation: the ERP snapshot, adjusted for the documents sent since."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, isnotnull, lit, xxhash64

from tillbook.operators import outbox, reservations
from tillbook.plans.inbox import Inbox, read_inbox
from tillbook.settings import Settings
from tillbook.sources import erp, schemas
from tillbook.sources.arrivals import list_table_files
from tillbook.sources.books import Books, ChangeSet
from tillbook.sources.scratch import materialize


class StockState(NamedTuple):
    """The materialized opening `stock` of a sync and the `in_flight` requests it accounts for.

    Running stock also sets the `snapshot` id and the `inbox` it was computed from. Strict stock
    additionally sets `choices`, the provisional warehouse assignments of earlier syncs.
    """

    stock: DataFrame
    in_flight: DataFrame
    snapshot: int | None = None
    inbox: Inbox | None = None
    choices: DataFrame | None = None


def read_stock(books: Books) -> DataFrame:
    """Read the `available` quantity per SKU and warehouse from the ERP snapshot."""
    return erp.stock_availability(books["erp_stock"]).select(
        "sku", "warehouse", "available"
    )


def get_snapshot_id(books: Books) -> int:
    """Return a checksum that changes whenever a stock snapshot file changes."""
    checksum = coalesce(bit_xor(xxhash64("*")), lit(0))
    return list_table_files(books, "erp_stock").agg(checksum).first()[0]


def read_snapshot_state(books: Books) -> StockState:
    """Return the unadjusted snapshot, with no in-flight requests."""
    return StockState(
        materialize(read_stock(books)),
        schemas.create_empty_table(books.spark, "outbox"),
    )


def compute_running_stock_state(books: Books, settings: Settings) -> StockState:
    """Adjust the snapshot for documents accepted since and units reserved by open deliveries."""
    snapshot_id = get_snapshot_id(books)
    inbox = read_inbox(books)
    request_states = outbox.get_request_states(
        books["outbox"].filter(isnotnull("txn_key")), inbox.standing
    )
    booked = books["booked_stock"].filter(col("snapshot") == snapshot_id)
    reserved = reservations.held_units(request_states, settings)
    stock = materialize(reservations.carried_stock(read_stock(books), booked, reserved))
    stock_state = StockState(
        stock,
        request_states.filter(reservations.is_in_flight(settings)),
        snapshot_id,
        inbox,
    )
    if not settings.strict_stock:
        return stock_state
    ledger = books["sales_ledger"]
    stored_assignments = books["provisional_warehouses"]
    assignments = reservations.provisional_choices(
        ledger, stored_assignments, stock_state.in_flight
    )
    return stock_state._replace(choices=materialize(assignments))


def held_stock(books: Books, settings: Settings) -> DataFrame:
    """Return the units reserved per SKU and warehouse by deliveries neither rejected nor booked."""
    request_states = outbox.get_request_states(
        books["outbox"], read_inbox(books).standing
    )
    return reservations.held_units(request_states, settings)


def build_stock_change(
    books: Books, replies: DataFrame, settings: Settings
) -> ChangeSet:
    """Build the booked_stock update to commit with `replies`, so accepted units stay counted."""
    if not books.folders("outbox") or not books.has("erp_stock"):
        return ChangeSet()
    documents = books["outbox"].filter(isnotnull("txn_key")).drop("request_id")
    request_states = outbox.get_request_states(
        reservations.with_lines(documents), replies
    )
    booked = reservations.with_accepted(
        books["booked_stock"], request_states, get_snapshot_id(books), settings
    )
    return ChangeSet({"booked_stock": booked})
