from tillwise.llm.cli import main

main()
