-- Active stores created from midnight of D-7 to midnight of D-1.
SELECT store_id, state, company_id, date_created FROM stores
WHERE active = 1 AND date_created BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
