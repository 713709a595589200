SELECT * EXCLUDE (as_of) FROM rfm_states WHERE as_of = DATE '2021-01-31'
