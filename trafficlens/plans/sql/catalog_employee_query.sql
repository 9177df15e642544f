SELECT empno, ename, sal FROM employees
