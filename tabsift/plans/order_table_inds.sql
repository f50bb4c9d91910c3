-- Unary inclusion dependencies among all columns of the seven order-processing
-- tables: A < B when every distinct text value of A occurs in B (NULL as 'null').
WITH cells AS (
  SELECT DISTINCT attr, value FROM (
    SELECT 'r_regionkey' AS attr, coalesce(CAST(r_regionkey AS VARCHAR), 'null') AS value FROM region
    UNION ALL
    SELECT 'r_name' AS attr, coalesce(CAST(r_name AS VARCHAR), 'null') AS value FROM region
    UNION ALL
    SELECT 'n_nationkey' AS attr, coalesce(CAST(n_nationkey AS VARCHAR), 'null') AS value FROM nation
    UNION ALL
    SELECT 'n_name' AS attr, coalesce(CAST(n_name AS VARCHAR), 'null') AS value FROM nation
    UNION ALL
    SELECT 'n_regionkey' AS attr, coalesce(CAST(n_regionkey AS VARCHAR), 'null') AS value FROM nation
    UNION ALL
    SELECT 'c_custkey' AS attr, coalesce(CAST(c_custkey AS VARCHAR), 'null') AS value FROM customer
    UNION ALL
    SELECT 'c_name' AS attr, coalesce(CAST(c_name AS VARCHAR), 'null') AS value FROM customer
    UNION ALL
    SELECT 'c_nationkey' AS attr, coalesce(CAST(c_nationkey AS VARCHAR), 'null') AS value FROM customer
    UNION ALL
    SELECT 'c_acctbal' AS attr, coalesce(CAST(c_acctbal AS VARCHAR), 'null') AS value FROM customer
    UNION ALL
    SELECT 'c_mktsegment' AS attr, coalesce(CAST(c_mktsegment AS VARCHAR), 'null') AS value FROM customer
    UNION ALL
    SELECT 's_suppkey' AS attr, coalesce(CAST(s_suppkey AS VARCHAR), 'null') AS value FROM supplier
    UNION ALL
    SELECT 's_name' AS attr, coalesce(CAST(s_name AS VARCHAR), 'null') AS value FROM supplier
    UNION ALL
    SELECT 's_nationkey' AS attr, coalesce(CAST(s_nationkey AS VARCHAR), 'null') AS value FROM supplier
    UNION ALL
    SELECT 's_acctbal' AS attr, coalesce(CAST(s_acctbal AS VARCHAR), 'null') AS value FROM supplier
    UNION ALL
    SELECT 'p_partkey' AS attr, coalesce(CAST(p_partkey AS VARCHAR), 'null') AS value FROM part
    UNION ALL
    SELECT 'p_name' AS attr, coalesce(CAST(p_name AS VARCHAR), 'null') AS value FROM part
    UNION ALL
    SELECT 'p_brand' AS attr, coalesce(CAST(p_brand AS VARCHAR), 'null') AS value FROM part
    UNION ALL
    SELECT 'p_type' AS attr, coalesce(CAST(p_type AS VARCHAR), 'null') AS value FROM part
    UNION ALL
    SELECT 'p_size' AS attr, coalesce(CAST(p_size AS VARCHAR), 'null') AS value FROM part
    UNION ALL
    SELECT 'p_retailprice' AS attr, coalesce(CAST(p_retailprice AS VARCHAR), 'null') AS value FROM part
    UNION ALL
    SELECT 'o_orderkey' AS attr, coalesce(CAST(o_orderkey AS VARCHAR), 'null') AS value FROM orders
    UNION ALL
    SELECT 'o_custkey' AS attr, coalesce(CAST(o_custkey AS VARCHAR), 'null') AS value FROM orders
    UNION ALL
    SELECT 'o_orderstatus' AS attr, coalesce(CAST(o_orderstatus AS VARCHAR), 'null') AS value FROM orders
    UNION ALL
    SELECT 'o_totalprice' AS attr, coalesce(CAST(o_totalprice AS VARCHAR), 'null') AS value FROM orders
    UNION ALL
    SELECT 'o_orderdate' AS attr, coalesce(CAST(o_orderdate AS VARCHAR), 'null') AS value FROM orders
    UNION ALL
    SELECT 'o_orderpriority' AS attr, coalesce(CAST(o_orderpriority AS VARCHAR), 'null') AS value FROM orders
    UNION ALL
    SELECT 'l_orderkey' AS attr, coalesce(CAST(l_orderkey AS VARCHAR), 'null') AS value FROM lineitem
    UNION ALL
    SELECT 'l_partkey' AS attr, coalesce(CAST(l_partkey AS VARCHAR), 'null') AS value FROM lineitem
    UNION ALL
    SELECT 'l_suppkey' AS attr, coalesce(CAST(l_suppkey AS VARCHAR), 'null') AS value FROM lineitem
    UNION ALL
    SELECT 'l_linenumber' AS attr, coalesce(CAST(l_linenumber AS VARCHAR), 'null') AS value FROM lineitem
    UNION ALL
    SELECT 'l_quantity' AS attr, coalesce(CAST(l_quantity AS VARCHAR), 'null') AS value FROM lineitem
    UNION ALL
    SELECT 'l_extendedprice' AS attr, coalesce(CAST(l_extendedprice AS VARCHAR), 'null') AS value FROM lineitem
    UNION ALL
    SELECT 'l_discount' AS attr, coalesce(CAST(l_discount AS VARCHAR), 'null') AS value FROM lineitem
    UNION ALL
    SELECT 'l_tax' AS attr, coalesce(CAST(l_tax AS VARCHAR), 'null') AS value FROM lineitem
    UNION ALL
    SELECT 'l_returnflag' AS attr, coalesce(CAST(l_returnflag AS VARCHAR), 'null') AS value FROM lineitem
    UNION ALL
    SELECT 'l_linestatus' AS attr, coalesce(CAST(l_linestatus AS VARCHAR), 'null') AS value FROM lineitem
    UNION ALL
    SELECT 'l_shipdate' AS attr, coalesce(CAST(l_shipdate AS VARCHAR), 'null') AS value FROM lineitem
  )
),
sizes AS (SELECT attr, count(*) AS n FROM cells GROUP BY attr),
overlap AS (
  SELECT a.attr AS dependent, b.attr AS referenced, count(*) AS n
  FROM cells a JOIN cells b ON a.value = b.value AND a.attr <> b.attr
  GROUP BY a.attr, b.attr
)
SELECT o.dependent, o.referenced
FROM overlap o JOIN sizes s ON s.attr = o.dependent
WHERE o.n = s.n
