-- The imported stores table with its declared columns.
SELECT store_id, name, state, company_id, active, date_created FROM stores
