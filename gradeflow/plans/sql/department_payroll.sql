-- Headcount and salary totals per department string.
SELECT department, CAST(COUNT(*) AS BIGINT) AS headcount, CAST(SUM(CAST(salary AS DECIMAL(30,8))) AS DOUBLE) AS total_salary,
       AVG(salary) AS avg_salary, MAX(salary) AS max_salary
FROM employees
GROUP BY department
