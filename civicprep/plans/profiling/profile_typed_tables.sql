SELECT * FROM @typed_profile(orders)
UNION ALL SELECT * FROM @typed_profile(lineitem)
UNION ALL SELECT * FROM @typed_profile(events)
