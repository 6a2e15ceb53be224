SELECT 'train' AS roster, * FROM students_train
UNION ALL BY NAME
SELECT 'test' AS roster, * FROM students_test
