"""Schemas of all input tables, as Spark DDL strings."""

# Number of paper reel column groups in a batch record.
REEL_SLOTS = 45

_REEL_COLUMNS = ", ".join(
    f"order_{slot} double, reel_{slot} double, supplier_{slot} string, var_count_{slot} bigint"
    for slot in range(1, REEL_SLOTS + 1)
)

SCHEMAS = {
    # One row per write of a machine's controller state. Rows with the same seq are duplicates.
    "machine_state": """
        seq bigint, ts timestamp, write_id bigint, machine string, step int,
        final_cip boolean, in_roll boolean, end_roll boolean, strip_splice boolean, de_not_ready boolean,
        infeed bigint, outfeed bigint, infeed_de bigint""",
    # Operator-created headers for a batch (kind PAPER) or a sealing-strip run (kind STRIP).
    "run_headers": """
        header_id bigint, kind string, machine string, product_date date, product_id string,
        created_at timestamp""",
    # Batch records as stored by the plant.
    "batch_records": f"""
        batch_id bigint, machine string, product_date date, product_id string,
        start_time timestamp, end_time timestamp, end_time_cip timestamp,
        in_feed_mc bigint, out_feed_mc bigint, in_feed_de_mc bigint, sampling_waste bigint, scanned_briks bigint,
        downtime_count bigint, total_downtime_seconds bigint,
        de_downtime_count bigint, total_de_downtime_seconds bigint, {_REEL_COLUMNS}""",
    # Stored live metrics, one row per machine and day.
    "tracker_records": """
        run_key string, machine string, product_date date,
        start_time timestamp, end_time timestamp, end_time_cip timestamp,
        in_feed_mc bigint, out_feed_mc bigint, scanned_briks bigint, last_updated timestamp""",
    # Counter values captured just before a reset.
    "segment_records": """
        segment_id bigint, machine string, batch_id bigint, segment_no int,
        in_feed_seg bigint, out_feed_seg bigint, reset_time timestamp, ended_by string, log_time timestamp""",
    # Every attempted write to a batch record, as submitted. Rows with the same write_no are duplicates.
    "batch_writes": """
        write_no bigint, ts timestamp, batch_id bigint, machine string,
        in_feed_mc bigint, out_feed_mc bigint, in_feed_de_mc bigint, sampling_waste bigint,
        end_time timestamp, scanned_briks bigint,
        is_trusted boolean, app_name string, login_name string, host_name string""",
    # Stock movements, resends, receipts and pack sizes from the warehouse management system (WMS).
    "wms_transactions": """
        received_no string, transaction_type_id string, product_id string, production_date timestamp,
        group_code string, machine_code string, in_carton_amount string,
        create_date timestamp, posted_at timestamp""",
    "wms_resends": """
        product_id string, production_date timestamp, group_code string, machine_code string,
        tag_type int, first_amount_carton string, create_date timestamp, posted_at timestamp""",
    "wms_receipts": """
        received_no string, product_id string, production_date timestamp,
        group_code string, machine_code string, plan_production_date timestamp""",
    "wms_products": "product_id string, numbit string",
    # Change log of the bottle lines' basket table. Rows with the same edit_no are duplicates.
    "basket_edits": """
        edit_no bigint, ts timestamp, edit_kind string, basket_id bigint,
        product_id string, basket_type string, barcode string""",
    # Machine condition readings, with a breakdown label where known.
    "sensor_readings": """
        reading_id bigint, machine string, ts timestamp,
        running_hour double, heat_c double, vibration double, breakdown int""",
    # Product sent from preparation to a machine group, measured in the number of briks it would fill.
    "prep_batches": "prep_id bigint, machine_group string, product_date date, sent_at timestamp, prepared_briks bigint",
}


def declared_columns(table: str) -> dict[str, str]:
    """Return the table's column names mapped to their data types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))
