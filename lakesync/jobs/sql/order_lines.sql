-- Id, state, country and total price as comma-joined text; null as null.
SELECT concat_ws(',', coalesce(id, 'null'), coalesce(CAST(state AS VARCHAR), 'null'),
                 coalesce(country, 'null'), coalesce(CAST(totalprice AS VARCHAR), 'null')) AS line
FROM order_snapshot
