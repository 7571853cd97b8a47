-- Orders in state 5 of the platform-fulfilled store.
SELECT id, state, shipworksstoreid FROM order_snapshot WHERE state = 5 AND shipworksstoreid = 'MarketFBA.example'
