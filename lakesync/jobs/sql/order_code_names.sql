-- Names of the order's code columns from the lookup.
SELECT o.id AS order_id, s.name AS state_name, c.name AS country_name, p.name AS post_type_name,
       pc.name AS processcenter_name, pt.name AS pay_type_name
FROM order_snapshot o
LEFT JOIN (SELECT code, name FROM code_lookup WHERE kind = 'state') s ON o.state = s.code
LEFT JOIN (SELECT code, name FROM code_lookup WHERE kind = 'country') c ON o.countryid = c.code
LEFT JOIN (SELECT code, name FROM code_lookup WHERE kind = 'posttype') p ON o.posttype = p.code
LEFT JOIN (SELECT code, name FROM code_lookup WHERE kind = 'processcenter') pc ON o.processcenterid = pc.code
LEFT JOIN (SELECT code, name FROM code_lookup WHERE kind = 'paymenttype') pt ON o.paymenttype = pt.code
