"""Names and expected schemas of the shop's three source feeds."""

ORDERS = "orders"
STATUS = "status"
CUSTOMERS = "customers_cdc"

FEED_FIELDS = {
    ORDERS: {
        "order_id": "bigint",
        "order_timestamp": "string",
        "customer_id": "bigint",
        "country_code": "string",
        "amount": "double",
        "notifications": "string",
    },
    STATUS: {
        "order_id": "bigint",
        "status": "string",
        "status_timestamp": "string",
    },
    CUSTOMERS: {
        "customer_id": "bigint",
        "name": "string",
        "country": "string",
        "email": "string",
        "operation": "string",
        "sequence": "bigint",
    },
}

# Metadata columns added to every record during ingestion.
PROVENANCE_FIELDS = {
    "processing_time": "timestamp",
    "source_file": "string",
    "batch_no": "int",
}
