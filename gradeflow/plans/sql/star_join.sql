-- Line items joined to orders, customers, nations, regions and parts.
SELECT l.l_orderkey, l.l_partkey, r.r_name, p.p_type, l.l_quantity
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
JOIN part p ON l.l_partkey = p.p_partkey
