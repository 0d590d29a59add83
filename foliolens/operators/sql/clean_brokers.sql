-- Broker names.
select broker_id, broker_name
from brokers
