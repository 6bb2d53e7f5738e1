"""cartwheel: order-feed ETL on Spark.

Reads line-delimited JSON from a storefront, a point-of-sale system and a
shipping service; normalises it into eight shared tables (orders, customers,
order_items, order_sources, order_status, order_shipments, shipment_trackings,
order_errors); flags business-rule violations; records load events; and keeps
the newest version of each record with keep-latest deduplication.
"""

__version__ = "0.1.0"
