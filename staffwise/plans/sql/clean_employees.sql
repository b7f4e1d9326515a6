SELECT * FROM emp
