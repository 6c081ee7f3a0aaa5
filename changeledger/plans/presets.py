"""How the customer and contact feeds are applied."""

from changeledger.operators.changes import ChangeSpec
from changeledger.sources.schemas import CONTACT_COLUMNS, CUSTOMER_COLUMNS

# Customer feed: key customer_id, ordered by sequence_num; an operation of exactly
# 'DELETE' is a delete, anything else (NULL included) an upsert.
CUSTOMER_SPEC = ChangeSpec(
    keys=("customer_id",),
    sequence_by="sequence_num",
    columns=tuple(CUSTOMER_COLUMNS),
    tie_order=("first_name", "last_name", "email", "city", "state", "operation"),
    delete_when="operation = 'DELETE'",
)

# Contact points: key (customer_id, channel), ordered by changed_at; op 'D' deletes.
CONTACT_SPEC = ChangeSpec(
    keys=("customer_id", "channel"),
    sequence_by="changed_at",
    columns=tuple(CONTACT_COLUMNS),
    tie_order=("address", "verified", "opt_in", "tags", "op"),
    delete_when="op = 'D'",
)

# Snapshot-derived events: key customer_id, ordered by snapshot_date.
SNAPSHOT_SPEC = ChangeSpec(
    keys=("customer_id",),
    sequence_by="snapshot_date",
    columns=tuple(CUSTOMER_COLUMNS),
    tie_order=("first_name", "last_name", "email", "city", "state", "operation"),
    delete_when="operation = 'DELETE'",
)
