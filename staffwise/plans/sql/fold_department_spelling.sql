SELECT c.raw_value, c.canonical, f.n AS rows
FROM dept_canon c JOIN dept_freq f ON f.raw_value = c.raw_value
