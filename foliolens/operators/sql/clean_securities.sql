-- Security attributes used by the reports.
select security_id, ticker, security_name, asset_class, sector
from securities
