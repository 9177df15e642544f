WITH RECURSIVE links AS (
    SELECT e.empno AS emp, e.mgr AS mgr FROM employees e JOIN employees m ON e.mgr = m.empno
),
walk(emp, manager, depth) AS (
    SELECT emp, mgr, 1 FROM links
    UNION
    SELECT w.emp, l.mgr, w.depth + 1 FROM walk w JOIN links l ON l.emp = w.manager
    WHERE w.depth < (SELECT count(*) FROM employees)
),
chain AS (
    SELECT emp, manager, min(depth) AS depth FROM walk WHERE emp <> manager GROUP BY emp, manager
)
SELECT emp AS empno, manager AS manager_empno, CAST(depth AS INTEGER) AS depth FROM chain
