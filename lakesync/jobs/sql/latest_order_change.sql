-- One change per order id: highest version (null lowest), then highest change id.
SELECT * FROM order_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytimestamp DESC NULLS LAST, primaryid DESC) = 1
